$0 is null or ($0 similar to '-?\d+' and try_cast($0 as bigint) is not null)

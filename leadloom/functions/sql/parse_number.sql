case
    when $strip($0) similar to '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' and isfinite(try_cast($strip($0) as double))
        then try_cast($strip($0) as double)
end

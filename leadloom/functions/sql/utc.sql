make_timestamp(epoch_us($0))

strftime($0, '%b''%y')

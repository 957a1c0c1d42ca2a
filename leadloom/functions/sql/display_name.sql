coalesce(array_to_string([
    upper(piece[1]) || piece[2:]
    for piece in regexp_extract_all($normalize($0), '(?s)[^\pZ\t-\r\x85\[\]{}()/|\\<>!?@"^#$&~_,.:;*%+-]+|.')
], ''), left($0, 0))

SELECT file_name, byte_offset, value FROM tweet_lines WHERE regexp_matches(value, '[^\x00-\x20]')

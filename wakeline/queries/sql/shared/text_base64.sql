CASE WHEN serialization = 'text_base64' AND regexp_full_match(t, '[A-Za-z0-9+/]*={0,2}') AND length(t) % 4 = 0
    THEN try(decode(from_base64(t))) END

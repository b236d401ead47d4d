-- The number behind each distinct text of the relation spellings; null if it is none.
SELECT spelling,
    CASE
        WHEN regexp_full_match(text, '[+-]?(NaN|Infinity)') THEN try_cast(text AS DOUBLE)
        WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
            THEN try_cast(rtrim(text, 'dDfF') AS DOUBLE)
        WHEN hex.whole || hex.fraction <> ''
            THEN if(hex.sign = '-', -1, 1) * try_cast('0x' || hex.whole || hex.fraction AS BIGINT)
                * pow(2, try_cast(hex.exponent AS INTEGER) - 4 * length(hex.fraction))
    END AS number
FROM (
    SELECT DISTINCT spelling,
        regexp_replace(spelling, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text,
        regexp_extract(
            text,
            '^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[dDfF]?$',
            ['sign', 'whole', 'fraction', 'exponent']
        ) AS hex
    FROM spellings
)

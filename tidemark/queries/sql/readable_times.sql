-- The UTC moment of each readable text in time_texts.
SELECT text,
       try_cast(part.clock AS TIMESTAMP)
           - to_minutes(coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0)
                        * if(part.sign = '-', -1, 1)) AS moment
FROM (
    SELECT DISTINCT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM time_texts
    WHERE text NOT LIKE '0000%'
)

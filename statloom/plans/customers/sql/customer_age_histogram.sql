WITH ages AS (
    SELECT age, min(age) OVER () AS youngest, max(age) OVER () AS oldest,
           youngest - if(youngest = oldest, 0.5, 0)::DOUBLE AS low, greatest(oldest - youngest, 1) AS span
    FROM (${prepared_customers}) WHERE age IS NOT NULL
), slots AS (
    SELECT unnest(range(20)) AS place, low, span FROM (SELECT DISTINCT low, span FROM ages)
)
SELECT (place + 1)::INTEGER AS bin_no, slots.low + place * slots.span / 20 AS bin_start,
       slots.low + (place + 1) * slots.span / 20 AS bin_end, count(age) AS n
FROM slots LEFT JOIN ages ON place = least((20 * (age - ages.low))::BIGINT // ages.span, 19)
GROUP BY ALL

-- uses: product_hits
WITH buckets AS (
    SELECT 'value' AS facet, derived,
           CASE WHEN value IS NULL OR isnan(value) THEN 'missing'
                WHEN value < 10 THEN 'low' WHEN value < 100 THEN 'mid' ELSE 'high' END AS bucket
    FROM product_hits
    UNION ALL
    SELECT 'month', derived, coalesce(strftime(ts, '%Y-%m'), 'missing') FROM product_hits
    UNION ALL
    SELECT 'term', derived, unnest(list_distinct(tokens)) FROM product_hits
)
SELECT facet, bucket, count(*) AS doc_count, avg(derived) FILTER (isfinite(derived)) AS avg_derived
FROM buckets
WHERE bucket <> 'product'
GROUP BY facet, bucket
QUALIFY facet <> 'term'
     OR row_number() OVER (PARTITION BY facet ORDER BY doc_count DESC, bucket) <= 20

-- The distribution of each stat by month of loading.
-- uses: scored_lines
SELECT
    date_trunc('month', partition_key)::DATE AS month, column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value)::DOUBLE AS min_value,
    quantile_cont(value::DOUBLE, 0.25) AS q25,
    quantile_cont(value::DOUBLE, 0.5) AS q50,
    quantile_cont(value::DOUBLE, 0.75) AS q75,
    max(value)::DOUBLE AS max_value
FROM (SELECT * EXCLUDE (batting_points, pitching_points) FROM scored_lines)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(batting|pitching)_')))
GROUP BY ALL

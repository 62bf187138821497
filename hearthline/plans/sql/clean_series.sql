SELECT DISTINCT obs_date::DATE AS obs_date, numbers[1] AS mspus, numbers[2] AS mortgage30us, numbers[3] AS houst,
       numbers[4] AS csushpinsa, numbers[5] AS rhorusq156n, numbers[6] AS msacsr
FROM (
    SELECT obs_date, list_transform([mspus, mortgage30us, houst, csushpinsa, rhorusq156n, msacsr], lambda cell:
        CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                  AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END) AS numbers
    FROM series_staged
)

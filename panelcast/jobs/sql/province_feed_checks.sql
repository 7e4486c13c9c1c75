-- The rows with each defect, per province and month.
WITH tested AS (
    SELECT province, ym, count(*) OVER (PARTITION BY province, ym) AS total_rows, ym - 100 * yr::BIGINT AS mon,
           [
               if(mon BETWEEN 1 AND 12 AND qtr = yr || 'Q' || ((mon + 2) // 3), NULL, 'bad_period'),
               if(hospital_name <> '', NULL, 'missing_outlet'),
               if(province <> '' AND city <> '' AND county <> '', NULL, 'missing_place'),
               if(volume IS NULL OR amount IS NULL, 'missing_measure', NULL),
               if(volume < 0 OR amount < 0, 'negative', NULL),
               if(volume = 0 AND amount <> 0, 'amount_without_volume', NULL),
               if(amount = 0 AND volume <> 0, 'volume_without_amount', NULL)
           ] AS defects
    FROM province_feed
)
SELECT province, ym, defect, count(*) AS failed_rows, total_rows
FROM (SELECT *, unnest(defects) AS defect FROM tested)
WHERE defect IS NOT NULL
GROUP BY ALL

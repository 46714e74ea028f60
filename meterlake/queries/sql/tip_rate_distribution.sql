-- uses: regular_trips
SELECT distance_band,
       list_max(list_filter([0, 5, 10, 15, 20, 25, 30], lambda rate: 100 * tip >= rate * fare))
           AS tip_pct_from,
       count(*) AS trips, count(*) FILTER (tip = 0) AS untipped_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY distance_band) AS share_of_band
FROM regular_trips
WHERE payment_type = 1 AND tip >= 0
GROUP BY distance_band, tip_pct_from

-- The mean location of each padded postal prefix.
SELECT
    repeat('0', 5 - length(geolocation_zip_code_prefix)) || geolocation_zip_code_prefix AS zip_code_prefix,
    count(*) AS points,
    avg(if(isnan(geolocation_lat), NULL, geolocation_lat)) AS latitude,
    avg(if(isnan(geolocation_lng), NULL, geolocation_lng)) AS longitude
FROM geolocation
GROUP BY ALL

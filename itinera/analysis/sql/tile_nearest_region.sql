WITH nearest AS (
    SELECT quadkey, polygon_id,
        2 * 6371 * asin(sqrt(pow(sin(radians(r.latitude - t.latitude) / 2), 2)
            + cos(radians(t.latitude)) * cos(radians(r.latitude))
            * pow(sin(radians(r.longitude - t.longitude) / 2), 2))) AS distance_km
    FROM placed_tiles t, placed_regions r WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY quadkey ORDER BY distance_km, polygon_id) = 1
)
SELECT quadkey, polygon_id, distance_km
FROM tiles LEFT JOIN nearest USING (quadkey) WHERE regexp_full_match(quadkey, '[0-3]{14}')

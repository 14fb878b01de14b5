SELECT polygon_id, polygon_name, latitude, longitude FROM regions

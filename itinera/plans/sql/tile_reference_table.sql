SELECT quadkey, latitude, longitude FROM tiles

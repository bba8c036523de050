-- An expression for the distance between the rows or structs `here` and `there`.
(2 * 6371000 * asin(sqrt(
    sin(radians(there.latitude - here.latitude) / 2) ^ 2
    + cos(radians(here.latitude)) * cos(radians(there.latitude)) * sin(radians(there.longitude - here.longitude) / 2) ^ 2
)))

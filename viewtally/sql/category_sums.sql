coalesce(nullif(sum(CAST(duration AS DOUBLE)) FILTER (category = 'Truyền Hình'), 'NaN'), 0) AS tv,
coalesce(nullif(sum(CAST(duration AS DOUBLE)) FILTER (category = 'Phim Truyện'), 'NaN'), 0) AS movies,
coalesce(nullif(sum(CAST(duration AS DOUBLE)) FILTER (category = 'Giải Trí'), 'NaN'), 0) AS entertainment,
coalesce(nullif(sum(CAST(duration AS DOUBLE)) FILTER (category = 'Thiếu Nhi'), 'NaN'), 0) AS kids,
coalesce(nullif(sum(CAST(duration AS DOUBLE)) FILTER (category = 'Thể Thao'), 'NaN'), 0) AS sport

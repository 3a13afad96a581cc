CAST(coalesce(sum(duration) FILTER (category = 'Truyền Hình'), 0) AS BIGINT) AS tv,
CAST(coalesce(sum(duration) FILTER (category = 'Phim Truyện'), 0) AS BIGINT) AS movies,
CAST(coalesce(sum(duration) FILTER (category = 'Giải Trí'), 0) AS BIGINT) AS entertainment,
CAST(coalesce(sum(duration) FILTER (category = 'Thiếu Nhi'), 0) AS BIGINT) AS kids,
CAST(coalesce(sum(duration) FILTER (category = 'Thể Thao'), 0) AS BIGINT) AS sport,
CAST(coalesce(sum(duration) FILTER (category = 'Error'), 0) AS BIGINT) AS unmapped

WITH {{archive}},
positive AS (
    SELECT contract, category, sum(duration) / sum(sum(duration)) OVER (PARTITION BY contract) AS share
    FROM archive WHERE contract IS NOT NULL AND category <> 'Error'
    GROUP BY contract, category HAVING sum(duration) > 0
)
SELECT contract,
       coalesce(max(share) FILTER (category = 'Truyền Hình'), 0) AS tv_share,
       coalesce(max(share) FILTER (category = 'Phim Truyện'), 0) AS movies_share,
       coalesce(max(share) FILTER (category = 'Giải Trí'), 0) AS entertainment_share,
       coalesce(max(share) FILTER (category = 'Thiếu Nhi'), 0) AS kids_share,
       coalesce(max(share) FILTER (category = 'Thể Thao'), 0) AS sport_share,
       abs(sum(share * log2(share))) AS entropy_bits
FROM positive GROUP BY contract

WITH {{archive_profiles}}
SELECT contract,
       coalesce(nullif(concat_ws(', ',
           CASE WHEN tv > 0 THEN 'Truyền Hình' END,
           CASE WHEN movies > 0 THEN 'Phim Truyện' END,
           CASE WHEN entertainment > 0 THEN 'Giải Trí' END,
           CASE WHEN kids > 0 THEN 'Thiếu Nhi' END,
           CASE WHEN sport > 0 THEN 'Thể Thao' END), ''), 'Error') AS taste_list,
       (tv > 0)::INT + (movies > 0)::INT + (entertainment > 0)::INT + (kids > 0)::INT + (sport > 0)::INT
           AS categories_watched
FROM profiles

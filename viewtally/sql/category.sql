CASE
    WHEN app_name IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus') THEN 'Truyền Hình'
    WHEN app_name IN ('VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET') THEN 'Phim Truyện'
    WHEN app_name = 'RELAX' THEN 'Giải Trí'
    WHEN app_name = 'CHILD' THEN 'Thiếu Nhi'
    WHEN app_name = 'SPORT' THEN 'Thể Thao'
    ELSE 'Error'
END

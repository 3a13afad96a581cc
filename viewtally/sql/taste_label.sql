CASE
    WHEN entertainment > 0 THEN 'Giải Trí'
    WHEN kids > 0 THEN 'Thiếu Nhi'
    WHEN sport > 0 THEN 'Thể Thao'
    WHEN tv > 0 THEN 'Truyền Hình'
    WHEN movies > 0 THEN 'Phim Truyện'
    ELSE 'Error'
END

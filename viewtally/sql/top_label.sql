CASE greatest(tv, movies, entertainment, kids, sport)
    WHEN tv THEN 'Truyền Hình'
    WHEN movies THEN 'Phim Truyện'
    WHEN entertainment THEN 'Giải Trí'
    WHEN kids THEN 'Thiếu Nhi'
    WHEN sport THEN 'Thể Thao'
    ELSE 'Error'
END

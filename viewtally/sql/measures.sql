{{category_sums}},
count(mac) AS total_devices

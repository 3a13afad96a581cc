WITH {{archive}}
SELECT contract, mac, app_name, duration, category FROM archive

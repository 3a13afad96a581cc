WITH {{archive}}
SELECT contract, mac, app_name, duration FROM archive

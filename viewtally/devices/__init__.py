"""Device analytics: per-device profiles, sharing between contracts and household detection."""

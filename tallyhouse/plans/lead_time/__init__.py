"""Customer-facing lead times, calculated from each variant's actual shipping times."""

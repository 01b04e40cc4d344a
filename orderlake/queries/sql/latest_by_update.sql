SELECT * FROM latest_versions

SELECT * EXCLUDE (is_loadable) FROM archive_positions

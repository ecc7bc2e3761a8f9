SELECT * FROM lk_sources

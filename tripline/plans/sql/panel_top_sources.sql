-- uses: top_sources_timeline
SELECT * EXCLUDE (tick) FROM top_sources_timeline WHERE tick = '2025-01-14 23:00:00'

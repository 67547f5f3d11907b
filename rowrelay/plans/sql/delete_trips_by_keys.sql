-- uses: log, changes
SELECT * FROM target_trips WHERE id NOT IN (SELECT id FROM changes WHERE dataset = 'trips' AND op = 'd')

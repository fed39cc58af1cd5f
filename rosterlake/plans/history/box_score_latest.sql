-- One typed and scored line per game and player.
-- uses: current_lines
SELECT * EXCLUDE (partition_key, season) FROM current_lines

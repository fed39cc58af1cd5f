-- Current lines that have a game time.
-- uses: current_lines
SELECT * FROM current_lines WHERE game_time IS NOT NULL

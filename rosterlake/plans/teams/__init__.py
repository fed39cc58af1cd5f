"""Reports on fantasy teams: standings, rosters, payrolls, trades and lineups."""

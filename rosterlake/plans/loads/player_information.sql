-- Each search row with every listing of its id; null ids match each other.
SELECT
    playerid AS fantasy_id, teamid AS team_id, teamname AS team_name, playername AS player_name,
    site.positions AS positions_x, noteicon AS note_icon, onwatchlist AS on_watchlist,
    ondraftwatchlist AS on_draft_watchlist, cost, cappenalty AS cap_penalty, proteam AS pro_team,
    votedoff AS voted_off, ownershippct AS ownership_percentage, ownershipchanges AS ownership_changes,
    newsicon AS news_icon, ondlhtml AS on_dl_html, onrestrictedlist AS on_restricted_list,
    averagesalary AS average_salary, mediansalary AS median_salary, points, pointsrate AS points_rate,
    full_name, fg_id, fg_minor_id, pro_id, birthday, listing.positions AS positions_y, load_time
FROM player_search AS site
LEFT JOIN player_universe AS listing ON playerid IS NOT DISTINCT FROM listing.fantasy_id

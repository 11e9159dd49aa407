{season_standings}

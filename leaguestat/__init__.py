"""League analytics on Spark.

Turns raw quiz-league data (teams, players, games, results, the points
ladder, submitted score forms, stored rating-API responses and fetched web
pages) into league points, season standings, participation reports and
harvested tournament tables.  Every operator takes and returns DataFrames;
only the job functions in ``leaguestat.plans`` and ``leaguestat.streaming``
read folders and write snapshots.
"""

__version__ = "0.1.0"

"""tallyrank: Spark jobs for periodic snapshots of cumulative per-player
counters, such as a game server's daily leaderboard.

Landed HTML pages become raw snapshot rows; raw rows are parsed and reduced
to the days on which a player's counter state changed; the change log feeds
a monthly ranking by a weighted skill score, an hours measure and a
three-month history, published together as a serving table.
"""

__version__ = "0.1.0"

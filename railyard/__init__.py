"""railyard: railway operations analytics on Spark.

From a feed of train departures (plus delay reports, a future timetable and small
route, holiday and hour-profile dimensions) the library computes demand,
occupancy, platform and delay statistics, forecasts passenger demand, scores the
risk of delay, sizes coaches per service and ranks planning actions.  Every
operator is a function from DataFrames to a DataFrame; the models are MLlib
pipelines plus one distributed least-squares fit.
"""

__version__ = "0.1.0"

"""caleta: Spark jobs that clean and publish coastal water-quality monitoring data.

Two scheduled batch jobs and their table maintenance, written as composable
``DataFrame -> DataFrame`` operators:

* the readings job turns raw laboratory lines (decimal-comma numbers,
  day-month-year dates, drifting station names, corrupted coordinates,
  replicates) into one clean row per water body, medium, station, parameter
  and date, plus review reports and a published subset merged by key;
* the compliance job turns stored pages of a facility registry into a
  facility table, an event table and plain-language summaries.

Bad data is reported, never guessed at.
"""

__version__ = "0.1.0"

"""crowdlens: regional crowd analytics over mobile signalling data, on Spark.

Sightings of subscribers at cell towers are reduced to hourly presence per
region; presence is then joined to subscriber profiles to answer audience
counts and lists, gender and age portraits, heat maps and flows, for every
region and hour in one distributed job.
"""

__version__ = "0.1.0"

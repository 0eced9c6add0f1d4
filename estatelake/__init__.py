"""estatelake: a Spark-native analytics library for residential brokerage data.

The library turns raw brokerage files (offices, properties, customers,
inquiries, contracts, market indicators) and public map layers (zoning,
hazards, land prices, stations, population meshes, points of interest) into
conformed silver tables, geo-enriched property rows, business marts, a metric
layer evaluated at any grain, role-masked views, and text/vector tables for
retrieval.  Every operator is a DataFrame -> DataFrame function so Catalyst
plans the whole job; Python runs on executors only where Spark has no
built-in expression (Unicode normalisation, Shapefile decoding, pluggable
model backends).
"""

__version__ = "0.1.0"

"""Whole jobs assembled from operators.

``network.Network`` builds one graph profile from a stop table and shares
its pieces (clean stops, stations, pairs, edges, degrees, PageRank) between
the reports of one job.  ``queries`` holds one function per report, each
taking a Spark session and the folder of a network's tables.  ``runs``
holds the end-to-end runs that also write their outputs.
"""

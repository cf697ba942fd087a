"""Runnable jobs: each reads the input tables under a base folder and returns its result.

Every job is a function ``job(spark, base)``; jobs that must persist tables
write them under a fresh folder of the session's shared checkpoint folder
(see :mod:`crease.session`) and return the written table.
"""

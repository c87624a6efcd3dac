"""Schedulable pipeline jobs: load, build, check, export and refresh."""

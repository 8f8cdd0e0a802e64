"""Pipelines that validate, write and publish data: import, views, layout and full build."""

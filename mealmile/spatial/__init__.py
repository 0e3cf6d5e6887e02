"""Spatial analyses of orders: heatmaps, nearest restaurants, sites, regions and markets."""

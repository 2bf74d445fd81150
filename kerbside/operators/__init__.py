"""DataFrame transformations on trips, fares and rides."""

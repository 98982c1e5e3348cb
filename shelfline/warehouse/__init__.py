"""Dimensional modelling: building the star schema from listings and merging new scrapes into it."""

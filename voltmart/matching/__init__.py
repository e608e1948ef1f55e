"""Entity resolution for providers, cities, spelling variants and vehicle records."""

"""Query plans over the star: reports, growth analysis and dashboard datasets."""

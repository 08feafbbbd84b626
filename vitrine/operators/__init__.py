"""DataFrame-to-DataFrame steps. None of them runs a Spark action unless its
docstring says so; each returns a lazy plan for Catalyst to optimise."""

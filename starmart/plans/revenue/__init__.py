"""Order revenue, including tax and freight, by period and territory."""

"""Jobs: batch reports, ELT layers, CSV and API loads, lake landing and publishing."""

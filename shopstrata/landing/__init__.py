"""Jobs that populate the landing zone: synthetic web events, retail sheets and the review feed."""

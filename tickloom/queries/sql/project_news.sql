SELECT * FROM {normalised_news} WHERE date IS NOT NULL

SELECT ts FROM delivered_text

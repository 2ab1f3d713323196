SELECT payload FROM event_feed

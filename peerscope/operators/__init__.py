"""DataFrame-to-DataFrame building blocks: keys, peers, periods and cuts."""

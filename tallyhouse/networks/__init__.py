"""Graph analysis of customers and accounts: entity resolution and transfer reachability."""

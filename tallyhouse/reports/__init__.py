"""Business reports on payments, accounts, customers and loans."""

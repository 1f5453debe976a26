"""Stock transfers between locations: stuck transfers, transit times and dependent orders."""

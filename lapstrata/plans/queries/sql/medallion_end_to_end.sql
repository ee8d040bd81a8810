SELECT mart, driver_name, total FROM csv_leaderboards

SELECT run_no, run_stamp, driver_id, driver_name, total_wins FROM wins_after_each_delivery

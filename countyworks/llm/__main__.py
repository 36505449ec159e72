from countyworks.cli import main
from countyworks.jobs import find_jobs_in_modules
from countyworks.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules(jobs))
